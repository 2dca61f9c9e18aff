"""Registry of the library's queries and their SQL, discovered by inspecting the query modules."""

import inspect
import pkgutil
from importlib import import_module

from shelfcast import queries

_HELPER_MODULES = {"common", "sql_parts"}
_QUERY_MODULE_NAMES = {
    module.name for module in pkgutil.iter_modules(queries.__path__)
} - _HELPER_MODULES

QUERIES = {}
SQL = {}

for topic in sorted(name for name in _QUERY_MODULE_NAMES if not name.endswith("_sql")):
    module = import_module(f"{queries.__name__}.{topic}")
    statements = (
        vars(import_module(f"{module.__name__}_sql"))
        if f"{topic}_sql" in _QUERY_MODULE_NAMES
        else {}
    )
    for name, function in inspect.getmembers(module, inspect.isfunction):
        if function.__module__ == module.__name__ and not name.startswith("_"):
            QUERIES[name] = function
            if name.upper() in statements:
                SQL[name] = statements[name.upper()]

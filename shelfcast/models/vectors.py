"""Assemble the full design matrix as MLlib vectors so any estimator can use the same features."""

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.encoding import STORE_COL, Encoding
from shelfcast.operators.ordering import add_row_number


def with_feature_vector(
    df: DataFrame, encoding: Encoding, output_col: str = "features"
) -> DataFrame:
    """Add a feature vector in ``Encoding.feature_names`` order, sparse when that is smaller."""
    source_cols = {
        f"_x{i}": column for i, (_, column) in enumerate(encoding.shared_features, 1)
    }
    encoded_df = df.withColumn("_shared", encoding.vector()).withColumns(
        {input_col: F.col("_shared")[i] for i, input_col in enumerate(source_cols, 1)}
    )
    if encoding.n_stores > 1:
        encoded_df = _with_store_indicators(encoded_df, encoding, "_stores")
        source_cols["_stores"] = STORE_COL
    input_cols = sorted(
        source_cols, key=lambda input_col: encoding.position_of(source_cols[input_col])
    )
    assembled_df = VectorAssembler(
        inputCols=input_cols, outputCol=output_col
    ).transform(encoded_df)
    return assembled_df.select(*df.columns, output_col)


def _with_store_indicators(
    df: DataFrame, encoding: Encoding, output_col: str
) -> DataFrame:
    # OneHotEncoder drops the last category, so map stores without an indicator to that index.
    last_index = encoding.n_stores - 1
    encoder = OneHotEncoder(inputCol="_store_no", outputCol=output_col)
    encoder_model = encoder.fit(
        df.sparkSession.range(last_index, last_index + 1).toDF("_store_no")
    )
    store_index_df = add_row_number(encoding.stores, STORE_COL).selectExpr(
        STORE_COL, "place - 1 AS _store_no"
    )
    return encoder_model.transform(
        df.join(store_index_df, STORE_COL, "left").fillna({"_store_no": last_index})
    )

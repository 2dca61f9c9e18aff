"""Raw file readers, output tables and stores."""

"""Writers: spreadsheet CSV and the partitioned price history table."""

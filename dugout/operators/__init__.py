"""Generic DataFrame operators. They take column names as arguments and do not depend on specific tables."""

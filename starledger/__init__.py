"""starledger: load, report on and audit a bank's star schema with Spark DataFrames."""

"""Business defaults. Every function that uses one also takes it as a parameter."""

# Only lines dated in this calendar year are migrated.
YEAR = 2024

# The quality gate fails when more than this percentage of the lines is invalid.
THRESHOLD_PCT = 5.0

# Maximum number of unbalanced transactions listed in the validation output and the report.
MAX_LISTED_TRANSACTIONS = 10

# The equity account into which a year's income and expenses are closed.
RETAINED_EARNINGS_ACCOUNT = 3100100

# Random seed for reproducible sampling and model training.
SEED = 42

"""Clean raw snapshots into publishable listings: normalize, flag, correct, impute and filter."""

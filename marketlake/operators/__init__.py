"""Generic DataFrame operators shared across jobs, independent of any table or price bound."""

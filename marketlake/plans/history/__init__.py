"""Build, repair, audit and query SCD Type 2 histories."""

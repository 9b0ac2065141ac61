"""workforce: attrition analytics on Spark.

Stages HR extracts, validates them, builds a star schema of jobs, employees
and outcomes, and reports turnover and rule-based risk, all as DataFrame
transformations with exact decimal results.
"""

__version__ = "0.1.0"

"""loanscope: loan-default analytics on Spark.

Turns a bank's account, client, disposition, card, district, loan and
transaction tables into one feature row per loan, profiles those features,
segments borrowers and trains, compares and applies classifiers that give
each loan a probability of default.  Every step is a DataFrame or MLlib
operation, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"

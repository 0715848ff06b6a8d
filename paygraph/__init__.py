"""Payment-graph analytics on Spark.

Reads peer-to-peer payment records from archives or streams, labels each
payment from the words and emoji in its message, builds one user graph per
category and measures how clustered each graph is, exactly and by sampling.
Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``.
"""

CATEGORIES = ("food", "drinks", "transportation", "bills")
UNCATEGORIZED = "uncategorized"

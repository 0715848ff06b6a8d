"""Text and vector operators for preparing language-model training data.

Every operator takes and returns DataFrames.  Documents have the columns
``doc_id`` and ``text``; a null text counts as empty.  Columns that an operator
adds replace input columns of the same name.
"""

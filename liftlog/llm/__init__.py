"""Operators that prepare text collections for training language models.

Every operator takes a DataFrame of documents and returns a DataFrame.  The
text column may be NULL, empty or very long; extra columns pass through where
an operator returns documents.
"""

"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with `doc_id` and `text` columns, and some also read
`lang` or `source`. Those named `with_...` add their result columns to the DataFrame, replacing any
existing columns with the same names; all others ignore columns they do not need.
"""

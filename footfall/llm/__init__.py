"""Text corpus preprocessing for language model training. See README.md in this directory for usage.

Operators take DataFrames of documents (`doc_id`, `text`, and in some cases `lang` or `source`) or
vectors (`vec_id`, `embedding`, `label`). Nothing else in the library depends on this package.
"""

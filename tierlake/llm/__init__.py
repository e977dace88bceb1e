"""Jobs that prepare a text corpus for training a language model.

Documents are rows with an integer `doc_id` and a `text` column. The rest of the library does not
depend on this package.
"""

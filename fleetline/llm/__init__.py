"""Operators that prepare text corpora, embeddings and chats for model training.

Each module holds one operator with a general interface (a DataFrame and column
names in, a DataFrame out); ``queries`` applies them to whole tables.  Nothing
outside this subpackage imports it.
"""

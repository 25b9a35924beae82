"""Operations of a training-data pipeline over documents, web pages, conversations and embeddings.

Each module holds one operation with a general interface; `queries` applies
them to the standard tables of a data folder.
"""

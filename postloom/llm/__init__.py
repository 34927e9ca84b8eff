"""Turn documents and web pages into training data for language models.

Each module implements one operator as DataFrame functions; ``queries`` applies them to a data folder. Nothing
else in the library depends on this package.
"""

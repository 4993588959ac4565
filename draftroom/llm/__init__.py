"""Text corpus preprocessing for language model training: from web pages to packed token sequences.

The rest of the library does not depend on this package.
"""

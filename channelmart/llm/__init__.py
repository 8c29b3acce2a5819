"""Operators that prepare web text for training language models.

Each module holds one operator with a general DataFrame interface and a thin
query over the ``documents`` or ``pages`` table. Nothing outside this
subpackage imports it.
"""

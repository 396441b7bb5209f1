"""Text-corpus operators: counting, cleaning, scanning, de-duplicating, mixing and packing documents.

Each module holds one operator that takes a DataFrame and returns one; ``jobs``
applies them to the ``documents`` table of a folder.
"""

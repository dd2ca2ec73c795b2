"""Operators that prepare a text corpus for training language models.

Each module holds one operator that works on any DataFrame with the columns it names; :mod:`jobs` applies them
to the corpus tables. Operators that write intermediate tables put them under the cluster's shared folder.
"""

"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise, operators read
only those two columns, so additional columns may have any name. Functions that filter or rewrite a corpus preserve
all of its columns. Nothing else in ``dugout`` depends on this package.
"""

from dugout.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

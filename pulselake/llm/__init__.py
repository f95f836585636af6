"""Operators that prepare text corpora for language model training. The rest of pulselake does not depend on them.

All operators treat null text as empty, pass other columns through unchanged, and overwrite any input
column that has the same name as an output column.
"""

from pulselake.session import register_pickle_by_value

register_pickle_by_value(__name__)

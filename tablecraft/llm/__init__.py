"""Operators that turn a web crawl into training data for language models.

Documents have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and ``html``.
Annotation operators return only the id and their own output columns. Filter operators return the
retained rows with all columns unchanged. In both cases, extra input columns cannot collide with
the operator's columns.
"""

from pyspark import cloudpickle

import tablecraft

# Pickle the package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(tablecraft)

"""Prepare text corpora for language model training: archives, filtering, deduplication, tokenisation and sharding.

The operators take and return DataFrames. A document has an integer ``doc_id`` and a ``text``. Unless an
operator documents otherwise:

* null text is treated as an empty string, and text of any length is processed without truncation;
* each input row produces one output row, so duplicates are preserved and empty input produces empty output;
* additional columns pass through, except that an output column overwrites an input column of the same name.

Nothing else in the library depends on this package.
"""

from areastat.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

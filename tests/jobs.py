"""Job lookup for tests: every plan function taking (spark, tables_dir)."""

from __future__ import annotations

from roadpulse.plans import batch, reports

_RENAMED = {"add_row_index": batch.add_row_index_query}

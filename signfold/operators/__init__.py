"""DataFrame transformations for graphs and clusterings.

The operators share four schemas:

* edges: ``src``, ``dst`` and optionally ``weight``. Rows with a null endpoint are dropped and a
  missing weight defaults to 1. Direction, duplicates and self-loops are preserved unless a function
  documents otherwise.
* pairs: ``src`` and ``dst`` with the smaller id first.
* vertices: ``id``.
* assignment: ``id`` and ``cluster_id``, one row per vertex. Validation and repair functions also
  accept dirty assignments; elsewhere, clean external input with `labels.resolve_labels` first.

Iterative functions run eagerly and return a DataFrame backed by their materialized result. Most
functions scan their input more than once, so call `scratch.materialize` on expensive inputs first.
"""

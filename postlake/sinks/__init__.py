"""Writers for the lake zones and exports.

Batch-keyed writes are idempotent: each batch is stored as its own file (or
files, for a large batch) named by batch time and ID under the zone's date
folders, so re-writing a batch replaces exactly that batch's files and leaves
the other batches of the same day untouched.
"""

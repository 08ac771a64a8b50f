"""Readers and writers: the shop's CSV export, snapshots, exports, reports, models, history and run metrics."""

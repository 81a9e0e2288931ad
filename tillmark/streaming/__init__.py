"""Streaming jobs that update tables incrementally as files arrive.

Each job processes the files added since its last run with the same ``out_dir`` and then stops, so
it can run on any schedule and resume after any failure. Watermarks are not used because
late-arriving rows must never be dropped.
"""

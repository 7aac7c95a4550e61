"""Structured Streaming jobs that incrementally update stored tables as new files arrive in a feed.

Each run processes all available data and then stops. Rerunning with the same `output_dir`, on a
schedule or after a failure, resumes from the checkpoint. Rows are never dropped for arriving
late, so the final tables do not depend on arrival order, batching or restarts.
"""

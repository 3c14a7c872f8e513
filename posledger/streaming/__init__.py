"""Continuous jobs on Structured Streaming: each increment runs a batch job in
``foreachBatch`` with a checkpoint, so a restart resumes where it stopped."""

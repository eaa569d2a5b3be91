"""Structured Streaming jobs that process files as they arrive in a landing folder.

Each job processes the available files and returns its current result. With ``follow`` it runs
continuously instead. All state is stored in the job's work folder, so it can be stopped at any
point and restarted without losing or duplicating data.
"""

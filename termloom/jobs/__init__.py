"""Job entry points that read input paths and write to output folders.

An output folder must be new, empty or from a previous run, and must not overlap the input. Each
job writes a fixed set of subfolders, overwriting the previous run's, and returns its main result.
"""

"""The shop's streaming jobs.

Each module defines jobs that can run on any message stream, plus functions that run a job over the
change log in a data directory and read back its output tables. Calling such a function again with
the same ``out_dir`` resumes where the previous run stopped.
"""

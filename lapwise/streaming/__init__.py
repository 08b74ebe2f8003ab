"""Streaming jobs that update tables incrementally as files arrive in the input directories.

Each call processes the files that have arrived since the last call with the same ``out_dir``,
``files_per_batch`` at a time, and returns the updated table. No watermarks are used, because
corrections can arrive weeks late and must still be applied.
"""

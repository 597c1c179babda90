"""The jobs. Each takes a session and a data folder, and returns its main result as a DataFrame.

Jobs that store tables also take ``out_dir``. Without it they write to scratch space that lasts until
the process ends. The folder ``sql`` states what the jobs compute in plain SQL, for tests.
"""

"""Jobs: each reads the named tables from a folder, runs one analysis and returns a DataFrame.

Jobs that save results write them to a fresh folder under the session's
shared checkpoint folder and return what they wrote, read back.
"""

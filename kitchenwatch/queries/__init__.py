"""Ready-made analyses. Each is a function of a session and the folder with the input tables.

A query that has to write tables does so in a scratch folder. To keep them, call the job it uses.
"""

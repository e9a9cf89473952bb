"""Jobs that load and maintain a warehouse.

Functions taking ``(spark, data_dir)`` read their input from that directory and return a DataFrame. Jobs that
write also accept a warehouse ``location``; if it is omitted, the job does a trial run in a scratch directory.
"""

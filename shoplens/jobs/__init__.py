"""Job entry points. Each reads its sources, writes tables under one output directory and resumes from it on restart.

``delay`` is always the watermark delay in seconds; events that arrive later go to the job's ``late`` table. If it is
omitted, a run that finalizes its input waits for all events, and any other run uses the job's default delay.
"""

"""Structured Streaming jobs.

Each job returns a ``DataStreamWriter``; the caller sets the trigger and starts it. Checkpoints are
stored inside the output folder, so restarting a job with the same folder resumes it.

The jobs set no watermark, because late data is always accepted and duplicate deliveries can arrive
at any time. Per-message state consists of the message ID, plus its subjects and reports for the
adaptive filter.
"""

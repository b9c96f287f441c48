"""End-to-end jobs that read stored inputs and publish outputs. All are safe to stop and rerun."""

VERDICTS_TABLE = "verdicts"

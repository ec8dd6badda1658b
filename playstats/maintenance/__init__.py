"""Jobs that update or delete stored rows: user erasure, load rollback, recording deduplication and reference repair.

Each job derives its changes from the current state of the store and modifies child tables before their parents.
The jobs are idempotent: rerunning an interrupted job completes it, and rerunning a finished job is a no-op.
"""

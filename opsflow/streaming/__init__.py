"""Jobs that update tables incrementally, from a stream or from scheduled batch loads.

Late data is always accepted, so there are no watermarks. State is stored in tables instead of
executor memory, and each batch writes rows only for the affected keys.
"""

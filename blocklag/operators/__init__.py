"""DataFrame transformations shared by batch and streaming jobs.

Most are lazy. Those that iterate or reuse an expensive result eagerly materialize it to shared scratch storage.
"""

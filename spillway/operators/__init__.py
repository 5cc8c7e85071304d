"""DataFrame-to-DataFrame building blocks.

``keys`` (repeats, conflicts, size-checked broadcasts), ``placement`` (row
widths and where values live), ``chunks`` (split, reassemble, integrity),
``offload`` (base and side tables and back), ``tables`` (create, append,
reload, defaults, identity, updates), ``updates`` (column upserts),
``constraints`` (NOT NULL and byte limits), ``layout`` (sorted copies, row
addresses, file reports), ``reports`` (footprint, change log, layout impact)
and ``translog`` (queries over an exported transaction log).
"""

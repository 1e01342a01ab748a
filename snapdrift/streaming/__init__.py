"""Tables maintained incrementally from the delivery and log streams.

Rows may be duplicated or arrive days late, and a delivery may span several micro-batches. No rows
may be dropped, so no watermark is used. Instead, each micro-batch updates only the affected scopes
of a stored table. Every write is tagged with its batch ID, which makes replays idempotent.
"""

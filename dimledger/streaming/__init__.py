"""Maintain dimensions with Structured Streaming.

Late records must never be dropped, and a change can arrive years late. A watermark therefore cannot
bound the state, so these queries are stateless in Spark: their state is the target table itself,
which each micro-batch updates using the batch operators.
"""

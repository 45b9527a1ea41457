"""Structured Streaming jobs that reuse the batch operators to update results incrementally as files arrive.

No job uses a watermark: a transaction can arrive months late and must still be counted, so state is never evicted.
"""

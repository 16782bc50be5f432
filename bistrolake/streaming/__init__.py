"""Structured Streaming jobs that incrementally update tables as input files arrive.

Each job processes all available data, stops, and returns its table. Rerunning with the same
`target` resumes from the checkpoint. No job uses a watermark: rows can arrive days late, and late
or duplicate rows must produce the same tables as rows delivered once and on time.
"""

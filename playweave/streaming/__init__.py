"""Streaming jobs.

Each job processes all files that have arrived since its last run, updates its tables in
`output_dir` and returns its main table. Rerun it with the same `output_dir` to resume. Feeds may
contain duplicate and arbitrarily late rows, so no job sets a watermark or drops late data.

Every job accepts two trigger options: `files_per_batch` limits the micro-batch size, and
`poll_seconds` keeps the job running, polling for new files at that interval until it is stopped.
"""

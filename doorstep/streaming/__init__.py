"""Structured Streaming jobs that update tables incrementally and resume from their checkpoints.

Each ``maintain_*`` function starts one job and stores its checkpoint and tables in the given
directory; restarting with the same directory resumes the job. With a trigger interval such as
``"1 minute"``, the job runs until stopped. Without one, it processes all available data and terminates.

No job sets a watermark, because outcomes and corrections arrive weeks late and must not be dropped.
"""

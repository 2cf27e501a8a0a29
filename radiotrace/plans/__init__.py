"""End-to-end pipelines: idempotent multi-step jobs that read inputs and write outputs."""

"""Run a job with ``python -m eventlake`` or by passing this file to ``spark-submit``."""

from eventlake.cli import main

if __name__ == "__main__":
    main()

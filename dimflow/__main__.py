"""Run a job with ``python -m dimflow`` or ``spark-submit``."""

from dimflow.cli import main

if __name__ == "__main__":
    main()

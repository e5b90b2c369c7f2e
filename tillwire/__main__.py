"""Run a job with ``python -m tillwire``, or pass this file to ``spark-submit``."""

from tillwire.cli import main

if __name__ == "__main__":
    main()

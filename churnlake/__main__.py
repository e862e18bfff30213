"""Entry point for ``python -m churnlake``; also usable as the ``spark-submit`` application file."""

from churnlake.cli import main

if __name__ == "__main__":
    main()

"""The entry point for ``python -m wardflow`` and ``spark-submit``."""

from wardflow.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

"""Entry point for ``python -m aftercare`` and for ``spark-submit``."""

from aftercare.cli import main

if __name__ == "__main__":
    raise SystemExit(main())

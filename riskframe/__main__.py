"""Entry point for ``python -m riskframe``."""

from riskframe.cli import main

if __name__ == "__main__":
    main()

"""Entry point for ``python -m panelwright`` and ``spark-submit``."""

from panelwright.cli import main

if __name__ == "__main__":
    main()

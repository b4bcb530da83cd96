"""Entry point for ``python -m balancete`` and ``spark-submit balancete/__main__.py``."""

from balancete.cli import main

if __name__ == "__main__":
    main()

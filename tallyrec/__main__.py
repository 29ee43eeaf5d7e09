"""The entry point for ``python -m tallyrec`` and for ``spark-submit``."""

from tallyrec.cli import main

if __name__ == "__main__":
    main()

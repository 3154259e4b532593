"""Entry point for `python -m padron` and for spark-submit."""

from padron.cli import main

if __name__ == "__main__":
    main()

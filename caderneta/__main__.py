"""Entry point for `python -m caderneta` and `spark-submit`."""

from caderneta.cli import main

if __name__ == "__main__":
    main()

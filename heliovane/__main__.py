import sys

from heliovane.cli import main

sys.exit(main())

from lotlens.cli import main

main()

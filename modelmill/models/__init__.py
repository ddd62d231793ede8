"""Decision trees and small neural networks: distributed training, persistence and scoring."""
